"""The main bronze-to-gold refresh job, with a quality gate before each layer."""
