-- Batch records at or past the loader group's stored offsets (0 where none is stored).
SELECT b.topic, b.partition, b."offset", b."timestamp", b."key", b.value
FROM batch_topic b
LEFT JOIN (SELECT * FROM offset_ledger WHERE topic_group = 'batch_msgs_loader') l ON l.partition_num = b.partition
WHERE b."offset" >= coalesce(l.offsets, 0)
