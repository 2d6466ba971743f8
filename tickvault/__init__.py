"""tickvault: one-minute price bars on Spark.

Decode, clean and enrich bar messages, type landed quote responses, merge bars
into a keyed table under a partial-update rule, replicate it, and report on
it, as batch jobs and Structured Streaming jobs (see ``tickvault.plans``).
"""
