"""The attribution job, which connects the operators to the source and output tables."""
