SELECT seq, partition_id, rec_offset, rec_key, rec_value, rec_ts FROM topic_records WHERE topic = 'stock-transactions'
