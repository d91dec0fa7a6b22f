"""Writers: run directories, date partitions, headered CSV, error logs."""
