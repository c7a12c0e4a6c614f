SELECT * FROM movies WHERE contains(
  'Copper Velmouth (1994),Quorlhaven: Second Crossing (1987);Zorvane Ascendant (2020)', title)
