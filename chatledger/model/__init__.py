"""Business definitions shared by all jobs: current users, subscriptions and messages."""
