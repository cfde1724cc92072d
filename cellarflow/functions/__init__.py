"""Column expressions: null tokens, text splitting, money and date parsing, keys, calendar."""
