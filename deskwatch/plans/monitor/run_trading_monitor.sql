-- uses: topic_metrics
SELECT * FROM topic_metrics
