"""Replay of the trip history to the topic, with delivery reporting."""
