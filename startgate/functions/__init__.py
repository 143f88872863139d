"""Row-level logic: column expressions and an HTML field extractor."""
