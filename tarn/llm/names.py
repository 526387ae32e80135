"""Personal names in texts, told by what stands around them, by their form and by known names."""

from __future__ import annotations

import re

#: Given names by language and gender; a name that is listed is replaced by another of its list.
GIVEN_NAMES = {
    "latin female": "Anna Maria Julia Laura Sophie Emma Claire Elena Lucia Carmen Ingrid Sabine Helen Alice Margaret Susan Camille Isabel Katharina Charlotte",
    "latin male": "Peter Thomas Michael Daniel David James Robert William Hans Stefan Pierre Antoine Carlos Miguel Javier Andreas Richard George Matthias Laurent",
    "cyrillic female": "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Юлия",
    "cyrillic male": "Иван Алексей Дмитрий Сергей Андрей Михаил Николай Павел Владимир Александр",
    "english female": "Mary Patricia Jennifer Linda Elizabeth Barbara Jessica Sarah Karen Lisa Nancy Betty Sandra Ashley Kimberly Emily Donna Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole Samantha Katherine Christine Rachel Carolyn Janet Heather Diane Olivia Julie Joyce Kelly Joan Megan Hannah Jane Kate Lucy Ann Anne Ruth Abigail Rosemary",
    "english male": "John Joseph Charles Christopher Matthew Anthony Donald Steven Paul Andrew Joshua Kenneth Kevin Brian Timothy Ronald Edward Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick Jack Dennis Jerry Tyler Aaron Henry Douglas Nathan Zachary Kyle Adam Harry Oliver Simon Tom Mike Jim Joe Bob Steve Ben Sam Tim Nick Luke Ian Neil Colin Graham Stuart",
    "german female": "Petra Monika Ursula Renate Helga Karin Brigitte Andrea Claudia Susanne Gabriele Birgit Heike Silke Anja Katrin Stefanie Nadine Lena Lea Hannelore Christa Gisela Erika Angelika Martina Nina Greta Johanna Franziska Ulrike Anke Antje Frieda Marlene",
    "german male": "Klaus Jürgen Wolfgang Günter Dieter Horst Manfred Uwe Bernd Frank Jörg Markus Christoph Sebastian Florian Tobias Jan Lukas Jonas Felix Maximilian Heinrich Karl Friedrich Werner Helmut Gerhard Rolf Rainer Holger Torsten Sven Lars Kai Philipp Moritz Johannes Otto Fritz Ulrich Dirk Ludwig Johann Walter Kurt",
    "french female": "Marie Nathalie Isabelle Sylvie Catherine Françoise Valérie Sandrine Céline Aurélie Émilie Chloé Léa Manon Inès Juliette Hélène Monique Jacqueline Véronique Brigitte Amélie Élodie Mathilde Pauline Margaux Geneviève",
    "french male": "Jean Michel Philippe Alain Nicolas Christophe Jacques Bernard Patrice Frédéric Olivier Julien Sébastien Guillaume François Étienne Mathieu Hugo Théo Gérard Henri Louis Marcel René Thierry Yves Luc Benoît Jérôme Cédric Pascal Didier Gilles",
    "spanish female": "Ana Lucía Marta Sofía Paula Pilar Rosario Mercedes Teresa Beatriz Rocío Alejandra Gabriela Valentina Ximena Inés Raquel Silvia Cristina Yolanda Montserrat Consuelo Dolores Guadalupe Josefa Isabela Fernanda María",
    "spanish male": "José Juan Manuel Francisco Antonio Luis Jesús Pedro Alejandro Fernando Sergio Pablo Jorge Alberto Álvaro Diego Rafael Ramón Enrique Ángel Andrés Joaquín Ignacio Eduardo Raúl Rubén Óscar Mario Ricardo Roberto Gonzalo Emilio Mateo",
    "russian female": "Наталия Людмила Галина Марина Надежда Валентина Оксана Дарья Анастасия Ксения Полина Алина Виктория Вера Софья Евгения Лариса Тамара Нина Маргарита",
    "russian male": "Максим Артём Евгений Виктор Юрий Игорь Олег Денис Антон Роман Кирилл Илья Никита Константин Борис Анатолий Василий Григорий Пётр Степан Вячеслав Георгий Фёдор",
    "other female": "Fatima Aisha Khadija Zeynep Ayşe Leila Yasmin Priya Anjali Deepika Sunita Mei Yuki Sakura Hanako Ngozi Amina Zainab Giulia Chiara Francesca Agnieszka Małgorzata Katarzyna Ewa Zofia Astrid Sigrid Linnea Freja",
    "other male": "Mohammed Muhammad Mohamed Ahmed Ali Omar Hassan Ibrahim Yusuf Mustafa Mehmet Emre Raj Rahul Amit Sanjay Vijay Arjun Wei Hiroshi Takashi Kenji Kofi Kwame Chinedu Giovanni Giuseppe Luca Marco Matteo Piotr Krzysztof Andrzej Tomasz Erik Anders Björn Nils João Paulo",
}
_LIST_OF: dict[str, list[str]] = {}
for _names in GIVEN_NAMES.values():
    _own = [_name for _name in _names.split() if _name not in _LIST_OF]
    _LIST_OF.update(dict.fromkeys(_own, _own))

FAMILY_NAMES = frozenset("""Smith Jones Williams Brown Taylor Davies Evans Thomas Roberts Walker Wright Hughes Edwards Green Lewis Clarke Clark Hall Allen Young King Scott
Baker Adams Mitchell Turner Phillips Campbell Parker Collins Murphy Kelly Cooper Morgan Bell Ward Miller Davis Moore Lee Harris Carter Rogers Reed Cook Bailey Bennett Gray
Müller Schmidt Schneider Fischer Weber Meyer Maier Wagner Becker Schulz Schulze Hoffmann Koch Bauer Richter Klein Wolf Schröder Neumann Schwarz Braun Krüger Hofmann Lange Krause Lehmann Vogel Keller
Martin Durand Dubois Moreau Lefebvre Leroy Roux Fournier Girard Bonnet Dupont Lambert Fontaine Rousseau Mercier Blanc Garnier Chevalier Morel Dupuis
García Garcia Rodríguez López Lopez Martín Sánchez Gómez Ruiz Díaz Moreno Álvarez Romero Alonso Navarro Torres Ramos Gil Serrano Molina Morales Ortega Delgado Castro Ortiz Rubio Silva Santos Costa
Patel Singh Kumar Sharma Khan Ahmed Ali Hussain Chen Wang Zhang Liu Yang Huang Zhao Zhou Kim Park Choi Nguyen Tran Tanaka Suzuki Sato Yamamoto Watanabe Okafor Mensah Boateng Rossi Russo Ferrari Bianchi Yılmaz Demir Kaya""".split())
#: Family names of a form that few other words have.
FAMILY_FORM = re.compile(r"(?:O['’]|Mc)[A-Z].+|.{2,}(?:nsson|dsson|rsson|lson|nson|dson|rson|kson|pson|sen|mann|bauer|meier|meyer|ndez|ínez|inez|érez|erez|ález|alez|ovic|ović|escu|opoulos|yan|dze|shvili|wski|wska|nski|ński|ńska|owicz|enko|oğlu|ова|ову|овой|овым|ева|еву|евой|ев|ов|енко|швили|ович|евич|овна|евна)")
TITLES = frozenset("Mr Mrs Ms Miss Mx Dr Prof Professor Doctor Herr Herrn Frau Doktor Monsieur Madame Mademoiselle Mme Mlle Maître Señor Señora Señorita Sr Sra Srta Don Doña Господин Госпожа".split())
#: Capitalized words that stand next to names or look like them, but belong to none.
OTHER_WORDS = frozenset("""The A An And Or But Of In On At To For From By With As If When While After Before This That These Those He She It We You They I My Our Your His Her Their Its Is Was Are Were Be Not No Yes So Then There Here What Who How Why Where
Later Earlier Meanwhile However Although Perhaps Maybe Soon Once Again Still Even Only Just Because Since Until Though Thus Therefore Later Finally Suddenly Instead Despite During Under Over Between Against Through Without Unlike Like
Später Danach Darauf Schließlich Inzwischen Vielleicht Trotzdem Deshalb Damals Dort Hier Jetzt Seit Während Obwohl Weil Plus Ensuite Puis Enfin Alors Ainsi Cependant Pendant Après Avant Depuis Aussi Comme Quand Luego Después Entonces Finalmente Mientras Durante Aunque También Ahora Antes Hasta Потом Затем Тогда Позже Однако Поэтому Когда Если Также Теперь После Здесь Там
Dear Hello Hi Hey Thanks Thank Best Kind Regards Sincerely Sir Madam Customer Team Contact Call Ask Meet Write Yesterday Today Tomorrow Now Also Both Each Every All Some Many Most More New Old Great North South East West Northern Southern Eastern Western Central United National International
Der Die Das Den Dem Des Ein Eine Einen Einem Und Oder Aber Von Zu Zum Zur Mit Auf Für Im Am Bei Nach Vor Wenn Als Ich Du Er Sie Es Wir Ihr Mein Meine Unser Nicht Auch Gestern Heute Morgen Liebe Lieber Sehr Hallo Ist War Hat Dann Doch Wie Was Wer Wo Sich Aus
Le La Les Un Une Et Ou Mais Dans Sur Pour Par Avec Chez En Au Aux Du De Ce Cette Ces Il Elle Nous Vous Ils Elles Je Mon Ma Mes Notre Votre Hier Demain Cher Chère Bonjour Merci Qui Que Selon Est
El Los Las Unos Unas Y O Pero Con Para Por Sin Sobre Desde Su Sus Mi Mis Nuestro Este Esta Estos Yo Tú Ella Nosotros Ayer Hoy Mañana Querido Querida Hola Gracias Según Cuando Es
И А Но В На С К По Из От Для Это Этот Эта Он Она Они Мы Вы Я Мой Моя Наш Вчера Сегодня Завтра Уважаемый Уважаемая Привет Город Река Улица Площадь
January February March April May June July August September October November December Januar Februar März Mai Juni Juli Oktober Dezember Monday Tuesday Wednesday Thursday Friday Saturday Sunday Montag Dienstag Mittwoch Donnerstag Freitag Samstag Sonntag
Street Road Avenue Lane Drive Square Boulevard Bridge Hill River Lake Mountain Mountains Valley Island Islands Beach Bay Coast Sea Ocean Forest Garden Gardens Castle Palace Tower House Hotel Restaurant Cafe Airport Station Port City Town Village County State States Kingdom Republic Province District Region
University College School Academy Institute Museum Library Theatre Theater Gallery Hospital Clinic Church Cathedral Temple Court Prison Stadium Club Party Union Council Committee Commission Parliament Senate Congress Government Ministry Department Office Agency Bureau Board Bank Fund Foundation Trust Society Association Organization League Cup Prize Award Act Law Code Treaty Agreement
Inc Ltd Llc Plc Corp Corporation Company Group Holding Holdings Partners Gmbh Ag Kg Se Sa Sarl Motors Electric Airlines Records Studios Pictures Press Times Post News Journal Magazine Review Software Systems Technologies Services Solutions Apache License Public General Software Version Windows Server Studio
Straße Strasse Platz Allee Weg Brücke Berg See Fluss Stadt Dorf Land Kreis Universität Schule Kirche Rathaus Bahnhof Flughafen Krankenhaus Verein Verlag Stiftung Partei Regierung Bundestag Firma Anfang Ende Mitte
Rue Place Pont Lac Mont Ville Village Université École Église Gare Hôpital Musée Société Banque Ministère Calle Plaza Avenida Puente Río Lago Monte Ciudad Universidad Escuela Iglesia Estación Hospital Museo Banco Ministerio
English German French Spanish Russian American British European Chinese Japanese Christmas Easter God Internet Web Chapter Section Article Figure Table Page Part Volume Edition Man Men Woman Women Person Lesson Season Reason""".split())

#: What introduces a person, and what persons do.
BEFORE = re.compile(
    r"(?:\b(?:name is|name:|author:?|i am|i['’]m|this is|ask for|speak (?:to|with)|met with|interview with|written by|signed by|signed,?|dear|hello|hi|regards,?|sincerely,?|friend|colleague|neighbou?r|husband|wife|son|daughter|brother|sister|mother|father|uncle|aunt|"
    r"president|minister|director|manager|ceo|patient|witness|heiße|heisse|name ist|namens|grüßen,?|grüße,?|freund(?:in)?|kolleg(?:e|in)|bruder|schwester|m['’]appelle|nommée?|amie?|collègue|frère|sœur|mari|cordialement,?|me llamo|llamad[oa]|amig[oa]|herman[oa]|espos[oa]|atentamente,?|зовут|по имени|друг|подруга|брат|сестра))\s+$",
    re.IGNORECASE)
AFTER = re.compile(
    r",?\s+(?:\(?(?:born|née?|geb\.|geboren|nacid[oa]|aged|родил(?:ся|ась))|said|says|told|wrote|writes|asked|replied|explained|lives|lived|was born|died|sagte|sagt|schrieb|erklärte|meinte|fragte|wohnt|lebt|a (?:dit|écrit|déclaré|expliqué|répondu)|habite|dijo|escribió|explicó|preguntó|vive|сказала?|написала?|живёт|живет)\b")

_UPPER = "".join(c for c in map(chr, range(0x530)) if c.isupper())
_LOWER = "".join(c for c in map(chr, range(0x530)) if c.islower())
_WORD = rf"(?:[ODLd]['’]|Ma?c)?[{_UPPER}](?:[{_LOWER}]+(?:-[{_UPPER}][{_LOWER}]+){{0,5}}|[{_UPPER}]+(?:-[{_UPPER}]+){{0,5}})(?!\w)"
WORD = re.compile(rf"(?<!\w){_WORD}")
SMALL = re.compile(rf"(?<!\w)[{_LOWER}]+(?!\w)")
_TITLE = "|".join(sorted(TITLES, key=len, reverse=True))
#: Capitalized words in a row, with initials and particles between them.
RUN = re.compile(rf"(?<!\w)(?:(?:{_TITLE})\.?[ \xa0]|(?:[{_UPPER}]\.[ \xa0]?){{1,5}}(?={_WORD})|{_WORD}[ \xa0](?=[{_UPPER}dvlzt]))(?:(?:(?:{_TITLE})\.|[{_UPPER}]\.|von|van|der|den|de|del|della|di|da|dos|la|le|du|zu|ter|{_WORD})(?:[ \xa0]|(?<=\.)|(?!\w)))+")
_PART = re.compile(rf"(?<!\w)(?:(?P<title>(?:{_TITLE})(?!\w))|(?P<word>{_WORD})|(?P<initial>[{_UPPER}]\.))")


def name_case(word: str) -> str:
    """A name as it is written outside of headings: DUPONT as Dupont."""
    return word.title() if word.isupper() else word


def listed(name: str) -> bool:
    """Whether ``name``, or each part of a double name, is a known given name."""
    return name in _LIST_OF or "-" in name and all(part in _LIST_OF for part in name.split("-"))


def others(name: str) -> list[str]:
    """The list that holds a known given name."""
    return _LIST_OF[name]


def _family(word: str) -> bool:
    return name_case(word) in FAMILY_NAMES or not word.isupper() and FAMILY_FORM.fullmatch(word) is not None


def _of_run(text: str, run: re.Match) -> list[tuple[int, int, str]]:
    """The names in one run of capitalized words."""
    found: list[tuple[int, int, str]] = []
    group: list[tuple[int, int, str]] = []
    # an initial or a "van" between words tells a name
    titled, initial = False, " van " in run[0]

    def close(last: bool) -> None:
        words = [name_case(w) for *_, w in group]
        at = 0
        while at < len(group):
            first = next((i for i in range(at, len(group)) if listed(words[i])), None)
            if first is None or titled and at == 0 and first > 0:
                break
            end = first + 1
            while end < len(group) and listed(words[end]):
                end += 1
            givens = end
            if end < len(group) and (not group[end][2].isupper() or len(words[end]) > 3 or _family(words[end])):
                end += 1
                if end < len(group) and _family(group[end][2]) and not listed(words[end]):
                    end += 1
            if end - first > 1 or titled and at == 0:
                lone = end - first == 1 or givens == end and titled and at == 0
                found.extend((*group[i][:2], "given" if i < givens and not (lone and i == end - 1) else "family") for i in range(first, end))
            elif initial and _family(words[first]):
                found.append((*group[first][:2], "family"))
            at = end
        if at == 0 and group and len(group) <= 4 and not (group[0][2].isupper() and not titled):
            pair = len(group) > 1
            around = pair and (group[0][0] == run.start() and BEFORE.search(text, max(0, run.start() - 24), run.start()) or last and AFTER.match(text, group[-1][1]))
            formed = (pair or initial) and _family(group[-1][2]) or pair and initial
            if titled or around or formed and len(set(words)) == len(words):
                if titled and not around:
                    del group[3 if pair and _family(group[-1][2]) else 2:]
                found.extend((a, b, "given" if i < len(group) - 1 else "family") for i, (a, b, _) in enumerate(group))

    for part in _PART.finditer(text, run.start(), run.end()):
        if part["title"]:
            close(False)
            group, titled, initial = [], True, False
        elif part["initial"]:
            initial = True
        elif name_case(part["word"]) in OTHER_WORDS:
            close(False)
            group, titled, initial = [], False, False
        else:
            group.append((*part.span(), part["word"]))
    close(True)
    return found


def find_names(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of given and family names, with every other mention of a name that the text shows to be one.

    At the start of a sentence a word that the text also writes in lower case is no such mention.
    """
    found = {start: (end, kind) for run in RUN.finditer(text) for start, end, kind in _of_run(text, run)}
    if not found:
        return []
    kinds: dict[str, str] = {}
    for start, (end, kind) in found.items():
        kinds.setdefault(name_case(text[start:end]), kind)
    lower = set(SMALL.findall(text)) & {name.lower() for name in kinds}
    for m in WORD.finditer(text):
        name = name_case(m[0])
        # a German genitive ends in s without an apostrophe
        cut = 0 if name in kinds else 1 if name[-1] == "s" and name[:-1] in kinds else None
        if cut is None or m.start() in found:
            continue
        name = name[:len(name) - cut]
        if name.lower() in lower and text[max(0, m.start() - 3):m.start()].rstrip()[-1:] in ("", ".", "!", "?", ":", "\n"):
            continue
        found[m.start()] = (m.end() - cut, kinds[name])
    return [(start, end, kind) for start, (end, kind) in sorted(found.items())]
