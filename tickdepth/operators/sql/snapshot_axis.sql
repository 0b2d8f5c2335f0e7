SELECT snap_idx, ts, label, n_rows FROM snapshots
