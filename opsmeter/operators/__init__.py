"""Table operators: version windows, as-of lookups, interval segments."""
