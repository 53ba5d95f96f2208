"""Token patterns for headline scoring and ticker mentions."""

from __future__ import annotations

# Words for sentiment: maximal runs of Unicode letters and apostrophes.
WORD_PATTERN = r"[\p{L}']+"

# Candidate tickers: 1 to 5 capitals A-Z with no letter, digit or underscore
# of any script directly before or after.
TICKER_PATTERN = r"(?<![\p{L}\p{N}_])[A-Z]{1,5}(?![\p{L}\p{N}_])"

# Capitalised words that are never taken as tickers.
TICKER_STOP_WORDS = ["A", "I", "THE", "AND", "FOR", "TO", "IN", "IS", "OF", "ON", "IT", "API",
                     "CEO", "ETF", "USA", "DD", "YOLO", "WSB"]
