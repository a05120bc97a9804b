"""Column expressions: text, lexicon scores, annotations, metrics and dates."""
