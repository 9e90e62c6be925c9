"""Readers, cleaners and writers of the raw inputs."""
