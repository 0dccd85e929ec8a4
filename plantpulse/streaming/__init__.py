"""The streaming job: live Structured Streaming queries and an exact batch replay of them."""
