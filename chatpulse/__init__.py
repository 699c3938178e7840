"""chatpulse: live-chat analytics on Apache Spark.

The library counts chat messages that use emotes and catchphrases, per
channel and per sampling window, finds each window's leading channel and each
channel's leading term, turns the results into topic records, and picks the
channels to follow from stored directory snapshots.  Every job is a Spark
DataFrame plan; the same column expressions drive batch reports over stored
history and Structured Streaming jobs over broker records.

Sub-packages:

* ``sources``    readers and writers for the stored tables and topic folders
* ``functions``  column expressions (tokenising, matching, windows, records)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      batch queries, one function per report
* ``streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"
