"""Column expressions: calendar keys, text cleaning, IPv4 parsing and masking."""
