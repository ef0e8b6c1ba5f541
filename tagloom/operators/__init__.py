"""DataFrame → DataFrame operators of the tagging, weighting, modelling and audience domains."""
