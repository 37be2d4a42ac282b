SELECT sport, medal, sex, country_noc, avg_height, avg_weight, computed_at
FROM published_snapshots
QUALIFY row_number() OVER (PARTITION BY sport, medal, sex, country_noc
                           ORDER BY computed_at DESC, partition_no DESC, msg_offset DESC) = 1
