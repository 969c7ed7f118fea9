"""Jobs that populate and maintain the history and latest-price tables."""
