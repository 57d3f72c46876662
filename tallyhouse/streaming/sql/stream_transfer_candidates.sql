{{possible_transfers}}
