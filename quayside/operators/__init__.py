"""DataFrame -> DataFrame operators: quality flags, curation, duplicates,
file checks, vendor row rules, profiling and identity linking."""
