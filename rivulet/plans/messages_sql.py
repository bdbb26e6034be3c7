"""DuckDB SQL stating what the topic, consumer and counter jobs return.

The tables are registered as views under their own names. Used by the tests
to check the Spark jobs against an independent engine.
"""

DOCUMENT_WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word
"""

TOPIC_OFFSET_AUDIT_SQL = """
WITH r AS (SELECT topic, partition, "offset", count(*) AS copies
           FROM topic_records GROUP BY ALL)
SELECT topic, partition, count(*)::BIGINT AS records, sum(copies)::BIGINT AS captured_rows,
       min("offset") AS first_offset, max("offset") AS last_offset,
       (max("offset") - min("offset") + 1 - count(*))::BIGINT AS missing_offsets,
       (sum(copies) - count(*))::BIGINT AS repeated_rows
FROM r GROUP BY topic, partition
"""

DUPLICATE_CAPTURES_SQL = """
SELECT topic, partition, "offset", count(*)::BIGINT AS copies
FROM topic_records GROUP BY ALL HAVING count(*) >= 2
"""

PRODUCER_RETRIES_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset",
                  key, value, "timestamp" FROM topic_records)
SELECT a.topic, a.partition, a."offset", min(b."offset") AS original_offset
FROM r a JOIN r b
  ON a.topic = b.topic AND a.partition = b.partition AND b."offset" < a."offset"
 AND a.key IS NOT DISTINCT FROM b.key AND a.value IS NOT DISTINCT FROM b.value
 AND a."timestamp" = b."timestamp"
GROUP BY ALL
"""

LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp"
           FROM topic_records WHERE topic = 'wordstream'),
m AS (SELECT *, max(epoch_us("timestamp")) OVER (PARTITION BY partition ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM r)
SELECT partition, "offset", "timestamp", (prior_max - epoch_us("timestamp"))::BIGINT AS lateness_us
FROM m WHERE epoch_us("timestamp") < prior_max - 600000000
"""

PAYLOAD_QUARANTINE_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", value
           FROM topic_records)
SELECT topic, partition, "offset",
       CASE WHEN value IS NULL THEN 'null'
            WHEN octet_length(value) = 0 THEN 'empty'
            WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
            ELSE 'ok' END AS status
FROM r
"""

COMMITTED_POSITIONS_SQL = """
SELECT group_id, topic, partition,
       arg_max("offset", (committed_at, "offset")) AS "offset",
       max(committed_at) AS committed_at
FROM group_offsets GROUP BY ALL
"""

CONSUMER_GROUP_LAG_SQL = """
WITH p AS (SELECT group_id, topic, partition,
                  arg_max("offset", (committed_at, "offset")) AS committed_offset
           FROM group_offsets GROUP BY ALL),
e AS (SELECT topic, partition, max("offset") + 1 AS log_end_offset FROM topic_records GROUP BY ALL)
SELECT p.group_id, p.topic, p.partition, p.committed_offset, e.log_end_offset,
       e.log_end_offset - p.committed_offset AS lag
FROM p LEFT JOIN e USING (topic, partition)
"""

COUNTER_READ_SQL = """
SELECT word, sum(coalesce("count", 0))::BIGINT AS count, count(*)::BIGINT AS documents
FROM stored_counts WHERE word IS NOT NULL GROUP BY word
"""

COUNTER_DEDUPE_SQL = """
SELECT min(_id) AS _id, word, sum("count")::BIGINT AS count, max(updated_at) AS updated_at
FROM stored_counts WHERE word IS NOT NULL GROUP BY word
UNION ALL
SELECT _id, word, "count", updated_at FROM stored_counts WHERE word IS NULL
"""
