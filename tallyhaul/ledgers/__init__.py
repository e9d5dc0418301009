"""Historical analysis of the raw ledgers, which store a full source snapshot for every run."""
