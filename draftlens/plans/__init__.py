"""Multi-step jobs with side effects: the match warehouse and the crawl."""
