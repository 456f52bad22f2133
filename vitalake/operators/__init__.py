"""DataFrame operators over records, templates, vocabularies and cohorts."""
