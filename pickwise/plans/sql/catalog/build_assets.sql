SELECT id, name, splash, icon FROM {{assets}}
