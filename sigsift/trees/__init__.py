"""Distributed training of decision trees, forests and boosted trees on partitioned events."""
