-- Committed offset, topic end and unconsumed records per consumer group and partition.
WITH groups AS (
    SELECT * FROM (VALUES ('batch_msgs_loader'), ('batch_msgs_audit')) g(topic_group)
), parts AS (
    SELECT partition, max("offset") + 1 AS end_offset FROM batch_topic GROUP BY partition
), c AS (
    SELECT g.topic_group, p.partition, p.end_offset, coalesce(l.offsets, 0) AS committed
    FROM groups g CROSS JOIN parts p
    LEFT JOIN offset_ledger l ON l.topic_group = g.topic_group AND l.partition_num = p.partition
)
SELECT topic_group, partition, committed, end_offset,
       (SELECT count(*) FROM batch_topic b WHERE b.partition = c.partition AND b."offset" >= c.committed) AS lag
FROM c
