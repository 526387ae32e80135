"""DataFrame -> DataFrame operators (batch form)."""
