-- Resume point per topic partition: the largest offset plus one.
SELECT topic, partition, max("offset") + 1 AS next_offset FROM batch_topic GROUP BY topic, partition
