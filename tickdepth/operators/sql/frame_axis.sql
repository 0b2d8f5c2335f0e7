SELECT frame, snap_idx, ts, label, step FROM frames
