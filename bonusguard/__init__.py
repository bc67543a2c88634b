"""Weekly driver fraud and bonus reporting on Apache Spark.

From trip counters, fraud flags, review sessions and verdicts, compute each driver's
flagged, verified and confirmed trips, the tiered weekly bonus earned, the amount to claw
back and the trips behind that deduction, for any number of cities and ISO weeks in one
Spark job, and publish the results as rerunnable partitioned tables.
"""
