SELECT frame_id, stream_name, outcome FROM {{opened_frames}}
