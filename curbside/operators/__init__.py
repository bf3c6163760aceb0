"""DataFrame operators: cleaning, decoding, counting, roll-ups, ranking."""
