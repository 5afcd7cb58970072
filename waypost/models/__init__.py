"""Models trained on passages before a cutoff date and evaluated on the days that follow."""
