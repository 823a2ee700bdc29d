"""Jobs that read and write the datamart, and the monthly run that orchestrates them."""
