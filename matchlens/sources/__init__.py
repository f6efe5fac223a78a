"""Readers for the league tables, the raw CSV feed and crest image files."""
