WITH {minute_summaries}
SELECT source_id, bucket_start, {summary_lines} FROM summaries
