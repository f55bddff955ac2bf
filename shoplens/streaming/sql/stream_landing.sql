SELECT topic, "partition", "offset", "timestamp", decode(value) AS value,
       CAST("timestamp" AS DATE) AS landing_date
FROM topic_messages
