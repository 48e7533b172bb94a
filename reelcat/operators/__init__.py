"""DataFrame-to-DataFrame jobs: cleaning, checks, reports and analyses."""
