"""Preparing text for language-model training: search, licences, archives, privacy, filters, mixing."""
