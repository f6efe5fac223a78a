"""DataFrame -> DataFrame transformations over match, feed and crest tables."""
