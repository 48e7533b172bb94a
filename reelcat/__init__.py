"""reelcat: batch and streaming Spark jobs for a film and television catalogue.

The library reads raw tab-separated catalogue dumps (titles, people, credits,
ratings, alternate titles, crews and episodes), cleans them into typed tables,
checks their keys and references, publishes checked snapshots atomically and
computes rating reports and catalogue analyses on top of them.  Every job is a
DataFrame plan, so Spark's optimizer chooses the physical strategy.
"""

__version__ = "0.2.0"
