"""Trip transformations: cleaning, vendor reports, pricing and data quality."""
