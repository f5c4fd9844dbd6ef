"""tillwave: retail event analytics on Spark.

Order lines, payments, stock moves, feedback, promotions, votes and member
changelogs arrive as message topics.  This package turns those topics into
the reports and derived topics a retail back office needs, as plain
DataFrame-to-DataFrame functions that run the same way on a laptop and on a
large cluster.

Subpackages
-----------
sources    reading topic tables (Parquet or Kafka envelopes), record identity,
           arrival order and redelivery handling
functions  column expressions: card masking, word extraction, header access,
           storage keys, rounding, strict JSON checks
operators  reusable relational building blocks: latest-by-key tables, as-of
           and interval joins, running folds, event-time windows with
           zero-grace lateness, retracting tallies, fan-out routing
plans      one module per business area; each public function is a job that
           reads the topic tables it needs and returns its result
streaming  the continuous forms of the stateful jobs (keyed state, watermarks,
           restartable sinks)
sinks      writing routed outputs, keyed JSON topics, audit taps, idempotent
           and upserted tables
"""

__version__ = "0.1.0"
