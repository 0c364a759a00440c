"""Jobs: the batch pipeline and the reports, each a plan of DataFrame operators."""
