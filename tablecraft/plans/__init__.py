"""Whole jobs built from the operators: consolidation, season report, input profile, wine model."""
