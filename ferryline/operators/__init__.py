"""DataFrame operators over landing listings, extracts, dictionaries, catalogs and grants."""
