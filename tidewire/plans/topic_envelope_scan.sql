-- Every news record with its six envelope columns unchanged.
SELECT "key", value, topic, partition, "offset", "timestamp" FROM news_topic
