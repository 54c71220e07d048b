"""Jobs: Bronze loads, Silver models, reports, checks and the full run."""
