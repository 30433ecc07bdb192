"""Column builders: generic bands, flags, clamps and scores, and the study's derived measures."""
