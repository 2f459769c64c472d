"""ticketlens: merchant support-ticket analytics as Spark DataFrame jobs.

The library turns warehouse extracts (businesses, payments, users, memberships), a helpdesk
export of tickets and logged language-model replies into a ranked report of unresolved
technical issues.  Every job is a composition of DataFrame transformations, so Catalyst
plans it and the cluster scales it; Python runs only at the model boundary.

Layout:
    sources/    declared schemas, scans of the raw inputs, writers of the outputs
    functions/  column expressions shared by the jobs (cleaning, JSON checks, links, time)
    operators/  DataFrame -> DataFrame transformations, one module per stage
    plans/      named jobs of (spark, base_dir, **parameters) that read tables and run operators
    streaming/  Structured Streaming variants of the incremental stages
"""

__version__ = "0.1.0"
