"""Per-vertical extraction presets: fields, label sets, keywords and data quality rules.

All verticals use the same operators and differ only in these declarations. To adapt a job to a different
vocabulary, edit the keywords here or pass your own fields.
"""
