"""Subscription, engagement and conversation analytics."""
