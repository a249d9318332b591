"""Jobs that change or export a loaded warehouse: deletes, repairs, corrections and layout."""
