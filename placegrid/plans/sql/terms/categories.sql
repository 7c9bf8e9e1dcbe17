SELECT unnest([
    'hospital', 'pharmacy', 'hotel', 'hostel', 'bar', 'cafe', 'pub', 'nightclub', 'restaurant', 'parking'
]) AS condition
