"""Readers and decoders for the topics, tracking files, pass archive and match sheet."""
