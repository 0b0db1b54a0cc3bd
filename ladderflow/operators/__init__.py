"""DataFrame operators: feed, book, quotes, depth, report, quality, history."""
