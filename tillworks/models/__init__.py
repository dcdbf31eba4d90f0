"""Models trained on the shop's history. Each trains on all rows before a cutoff and none after."""
