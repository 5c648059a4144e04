"""Column builders: predicates, tokens, masks, identifier checks, time."""
