"""Operations for preparing language-model training text: quality, duplicates, mixing, tokens."""
