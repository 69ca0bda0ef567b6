"""sponsorpulse: hiring signals for companies that sponsor late-stage clinical trials.

The library screens a trial registry for industry sponsors, keeps a keyed sponsor
dimension, resolves sponsors to listed securities from stored search responses,
turns stored job-search pages into job-count observations, and publishes daily
totals and daily, weekly and monthly hiring growth.  Every step is a Spark
DataFrame job: the work is partitioned and shuffled by Spark, never gathered on
one machine.
"""

CAP = 1000
"""Job boards show at most "1,000+" results; counts at or above this are capped."""
