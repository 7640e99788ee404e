"""Writers: month-partitioned and clustered tables, merges of touched partitions, CSV export."""
