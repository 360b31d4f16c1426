"""DataFrame transformations for words, links, leagues, edits and rankings."""
