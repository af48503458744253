"""Jobs that write data: loads, the quality-gated build, the daily run and exports."""
